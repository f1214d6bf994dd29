"""DataFrame-to-DataFrame operators: profiling audits, repair rules, KPIs and outlier checks."""
