"""Column expressions shared by the operators: names, rules, dates, valuation policy."""
