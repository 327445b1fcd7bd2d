"""Readers for landed files, stored tables and the city list, and senders for the web feeds."""
