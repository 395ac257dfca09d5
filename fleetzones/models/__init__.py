"""Models trained with Spark. Each has a `fit` function that returns the model as a DataFrame, and a function to apply it."""
