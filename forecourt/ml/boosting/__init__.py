"""Gradient-boosted trees with features that Spark ML lacks: second-order updates, leaf regularisation, a learned
default direction for nulls, leaf-wise growth, one-side sampling, quantile loss and exact Shapley values.

Training data stays in a distributed DataFrame. Each tree level takes one aggregation (`tallies`), and only its
histograms are collected to the driver, which selects the splits (`growth`). Multiple models can share the same passes
over the data (`training`).
"""
