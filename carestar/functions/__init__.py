"""Column -> Column rules: cleansing, change hashing and date helpers."""
