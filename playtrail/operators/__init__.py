"""DataFrame-to-DataFrame operators: cleaning, metrics, reports, profiles,
warehouse rules, incremental selection and test-data synthesis."""
