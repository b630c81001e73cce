"""Models for field classification, salary imputation, rate forecasting and segmentation."""
