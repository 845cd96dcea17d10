"""Generic DataFrame operators: no vehicle or rail knowledge lives here."""
