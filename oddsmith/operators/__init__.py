"""Composable DataFrame transformations.

Fitting makes a few passes over all features at once and collects only model-sized data to the
driver. Applying a fitted model is a projection, plus a join for category lists too long to inline.
"""
