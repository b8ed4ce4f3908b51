"""Predictive models. Each model is a table, fitted by aggregation and applied with a join."""
