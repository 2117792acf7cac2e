"""Reporting layer: data model, measures, slicers and page datasets."""
