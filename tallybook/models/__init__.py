"""Models trained on the stored tables: lead conversion, invoiced value forecasting and customer segmentation."""
