"""Fall-risk scores and the related customer records from a key-value store's change stream."""
