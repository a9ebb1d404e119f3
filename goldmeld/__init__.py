"""goldmeld: customer master-data management as Spark DataFrame jobs.

Staged source tables are cleansed and typed, duplicate customer records are
found with exact and trigram-similarity rules, reviewers' rejections are
applied, the remaining matches are merged into golden records under
per-attribute survivorship rules, and sales are re-pointed at those golden
records.  Every step is a DataFrame-to-DataFrame operator; the job layer in
``goldmeld.plans`` composes them and writes the resulting tables.
"""

__version__ = "0.1.0"
