"""Column builders shared by the operators: text, badges, dates and money."""
