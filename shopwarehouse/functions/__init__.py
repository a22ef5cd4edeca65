"""Column expressions shared by the models: money sums, dates, classifiers."""
