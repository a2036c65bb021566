"""Models trained on sales history: return risk, demand forecasting and customer segmentation."""
