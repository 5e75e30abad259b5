"""DataFrame transformations, and transformers fitted on the training set."""
