"""Readers and writers: tables, CSV files, the payment topic, saved models and the alert store."""
