"""Generic DataFrame operators, independent of domain entities such as streams, users and games."""
