"""Models trained on purchase history to predict delivery lead times and invoice disputes."""
