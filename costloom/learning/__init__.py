"""Advisory models for cost lines and running requests. None of them modifies its input data.

All models are trained on exact counts, so training and prediction are deterministic.
"""
