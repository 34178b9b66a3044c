"""Column functions: cleaning, labels and scoring formulas."""
