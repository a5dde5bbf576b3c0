"""Customer segmentation of travel-booking data on Spark: cohort, features, segments, reports."""
