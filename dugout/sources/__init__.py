"""Readers and writers of the raw feed tables and of the tables the jobs produce."""
