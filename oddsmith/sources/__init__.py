"""Readers for the lender's input data and writers for job results."""
