"""Machine learning models that predict outcomes, values, missing labels and peer groups."""
