"""crumbwise: classify retail navigation breadcrumbs into product categories on Spark.

The library scores breadcrumb texts with a one-vs-rest linear model published as a JSON
document, stems words with a lexicon given as raw text lines, and profiles what each store
sells.  Everything is a DataFrame-to-DataFrame function; the only values collected to the
Spark driver are a model's class list and table sizes used to decide on broadcasts.

Packages:
    sources    readers and writers: breadcrumbs, model documents, lexicon, JSON reports
    functions  column expressions: tokens, pair terms, sigmoid normalisation, argmax
    operators  DataFrame operators: features, scoring, reports, quality, evaluation
    plans      the batch report job, keyed upsert tables and the per-folder queries
    streaming  Structured Streaming versions of the reports
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
