"""Inputs and bookkeeping: raw feed tables, the landing area, CSV lines, the ledger."""
