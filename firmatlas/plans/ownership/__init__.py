"""Graph analysis of companies linked by ownership or shared partners."""
