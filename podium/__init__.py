"""podium: Spark jobs for dance-sport competition results.

The library turns stored result pages and scraped result tables into
validated, typed results, infers finalists, credits rule-based finals, builds
per-couple history features and trains and evaluates classifiers that predict
a final, all as DataFrame operators and Spark ML stages.
"""
