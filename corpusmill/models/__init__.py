"""Models trained on the prepared data: taggers, a classifier and a sequence model."""
