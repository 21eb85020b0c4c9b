"""Feature transformers that are fitted on training data and applied to other data without refitting.

They are `pyspark.ml` stages that operate on named columns, so a standard `Pipeline` can chain them with a model.
"""
