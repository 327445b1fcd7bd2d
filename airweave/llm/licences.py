"""Finding licence notices in files with a positional index of rare words.

How many files of the corpus hold a word tells how rare it is.  The index lists, for
the rarest words of every licence, where they stand in its text.  A file's words are
looked up there; each posting tells where the licence would start.  Where postings
agree, the licence's mandatory phrases must follow word for word.  Short names count
only if all of their words stand in a row, long notices also with some words changed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airweave.llm.tables import plain_words

LOOKED_UP = 8
SLACK = 3


@dataclass(frozen=True)
class Licence:
    label: str
    text: str
    must_have: tuple[str, ...] = ()  # none: the whole text, word for word


# Names of licences and the sentences by which files refer to them.
LICENCES = [
    Licence("gpl", "gnu general public license"),
    Licence("apache", "apache license"),
    Licence("cc-by", "cc by"),
    Licence("mit", "mit license"),
    Licence("lgpl", "gnu lesser general public license"),
    Licence("agpl", "gnu affero general public license"),
    Licence("mpl", "mozilla public license"),
    Licence("bsd", "bsd license"),
    Licence("isc", "isc license"),
    Licence("cc-by", "creative commons attribution"),
    Licence("cc-by-nc", "cc by nc"),
    Licence("cc-by-nd", "cc by nd"),
    Licence("cc-by-sa", "cc by sa"),
    Licence("cc0", "cc0 1 0"),
    Licence(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
        "public license as published by the free software foundation",
        ("free software", "general public license"),
    ),
    Licence(
        "apache",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
        "with the license",
        ("you may not use this file except in compliance",),
    ),
    Licence(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
        ("permission is hereby granted free of charge", "without restriction"),
    ),
    Licence(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met",
        ("source and binary forms", "with or without modification"),
    ),
    Licence(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee is hereby granted",),
    ),
    Licence(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
]

Places = dict[bytes, np.ndarray]
Postings = dict[bytes, list[tuple[int, int]]]


def licence_words(licences: list[Licence]) -> set[bytes]:
    return {w for licence in licences for w in licence.text.encode().split()}


def rare_words(licence: Licence, files: dict[bytes, int]) -> list[int]:
    """The places of a licence's rarest words, the rarest first."""
    words = licence.text.encode().split()
    return sorted(range(len(words)), key=lambda i: (files.get(words[i], 0), i))[:LOOKED_UP]


def rare_word_index(licences: list[Licence], files: dict[bytes, int]) -> Postings:
    """For each rare word, the numbers of the licences that it is rare in, and its place there."""
    index: Postings = {}
    for number, licence in enumerate(licences):
        for i in rare_words(licence, files):
            index.setdefault(licence.text.encode().split()[i], []).append((number, i))
    return index


def looked_up(places: Places, index: Postings) -> dict[int, list[np.ndarray]]:
    """Per licence that shares rare words with a file, where it would start by each of them."""
    starts: dict[int, list[np.ndarray]] = {}
    for word in index.keys() & places.keys():
        for number, i in index[word]:
            starts.setdefault(number, []).append(places[word] - i)
    return starts


def positions(text: str | None, known: set[bytes]) -> tuple[int, Places]:
    """How many words a text has, and where each of the known ones stands."""
    seen, places = 0, {}
    for words in plain_words(text):
        for i, word in enumerate(words, seen):
            if word in known:
                places.setdefault(word, []).append(i)
        seen += len(words)
    return seen, {word: np.array(at) for word, at in places.items()}


def in_a_row(words: list[bytes], places: Places, files: dict[bytes, int]) -> np.ndarray:
    """Where the words stand in a row: the places of the rarest, thinned out by the others."""
    if not all(w in places for w in words):
        return np.zeros(0, np.int64)
    starts = None
    for i in sorted(range(len(words)), key=lambda i: files.get(words[i], 0)):
        here = places[words[i]] - i
        starts = here if starts is None else np.intersect1d(starts, here, assume_unique=True)
        if not len(starts):
            break
    return starts


def near(at: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each start, whether a sorted place lies at most ``SLACK`` words from it."""
    return np.searchsorted(at, starts + SLACK, "right") > np.searchsorted(at, starts - SLACK)


def alike(licence: Licence, rare: list[np.ndarray], places: Places, files: dict[bytes, int]) -> list[tuple[int, float]]:
    """Where a long notice starts, and the share of its words that stand at their distance from there."""
    words = licence.text.encode().split()
    needed = min(LOOKED_UP, len(words)) // 2 + 1
    if len(rare) < needed:
        return []
    starts = np.unique(np.concatenate(rare))
    starts = starts[np.sum([near(at, starts) for at in rare], axis=0) >= needed]
    for phrase in licence.must_have:
        at = np.sort(in_a_row(phrase.encode().split(), places, files))
        within = np.searchsorted(at, starts + len(words) + SLACK) > np.searchsorted(at, starts - SLACK)
        starts = starts[within]
    none = np.zeros(0, np.int64)
    shares = np.mean([near(places.get(word, none) - i, starts) for i, word in enumerate(words)], axis=0)
    found: list[tuple[int, float]] = []
    for start, share in zip(starts.tolist(), shares.tolist(), strict=True):
        if found and start - found[-1][0] < len(words):  # the same notice, seen from another word
            found[-1] = max(found[-1], (start, share), key=lambda x: x[1])
        else:
            found.append((start, share))
    return found


def files_with(docs: DataFrame, text: str, known: set[bytes]) -> dict[bytes, int]:
    """How many of all documents hold each known word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files = dict.fromkeys(known, 0)
        for batch in batches:
            for t in batch["text"]:
                for word in set().union(*(known.intersection(words) for words in plain_words(t))):
                    files[word] += 1
        yield pd.DataFrame({"word": list(files), "n": list(files.values())})

    parts = docs.select(F.col(text).alias("text")).mapInPandas(count, "word binary, n long")
    return {bytes(word): n for word, n in parts.groupBy("word").agg(F.sum("n")).collect()}  # a row per licence word


def find_licences(docs: DataFrame, key: str = "doc_id", text: str = "text", licences: list[Licence] = LICENCES) -> DataFrame:
    """One row per input row: key, ``n_words`` and ``notices``.

    Each notice has its ``label``, the licence ``text`` that it matches, the ``word``
    (from 0) where it starts and the ``share`` of the licence's words found there, 1 for
    names.  Notices come in the order of ``licences``, then of their place.  A null
    or empty text has none.  Repeated rows are judged alike, and an empty table
    gives no rows.
    """
    known = licence_words(licences)
    files = files_with(docs, text, known)
    index = rare_word_index(licences, files)

    @F.pandas_udf("n_words long, notices array<struct<label: string, text: string, word: long, share: double>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            n, places = positions(t, known)
            notices = []
            for number, rare in sorted(looked_up(places, index).items()):
                licence = licences[number]
                if licence.must_have:
                    found = alike(licence, rare, places, files)
                else:
                    found = [(at, 1.0) for at in np.sort(in_a_row(licence.text.encode().split(), places, files)).tolist()]
                notices += [{"label": licence.label, "text": licence.text, "word": at, "share": share} for at, share in found]
            rows.append((n, notices))
        return pd.DataFrame(rows, columns=["n_words", "notices"])

    return docs.select(F.col(key), scan(text).alias("found")).select(key, "found.*")
