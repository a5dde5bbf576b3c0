"""DataFrame-to-DataFrame steps: cohort, repair, features, statistics, clustering, reports."""
