"""Readers and writers for corpora, stored tables, incoming files and object stores."""
