"""Readers and writers: the only modules of the library that touch storage."""
