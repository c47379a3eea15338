"""Generic DataFrame operators, independent of domain concepts such as orders, items or shifts."""
