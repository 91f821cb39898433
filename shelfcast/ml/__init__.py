"""Machine learning: demand forecasting, model explainability and customer segmentation."""
