"""Analysis of companies' individual and corporate partners."""
