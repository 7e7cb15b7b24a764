"""Readers and writers: sales lines, clients, requests, numeric tables, models and keyed tables."""
