"""Classifier training, tuning and persistence.

Both learners are data-parallel: each pass aggregates small summary statistics within each partition,
so only the aggregates are sent over the network and the rows are not shuffled.
"""
