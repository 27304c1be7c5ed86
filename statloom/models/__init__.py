"""Supervised model training, evaluation and explanation.

All passes over the data run on the executors. Only results that scale with model size are collected to the driver:
parameters, small matrices and histograms.
"""
