"""Load, clean, audit and reconcile two music catalogues on Apache Spark.

The *flat* catalogue arrives as tab-separated dumps and the *nested* one as JSON or XML documents.
They share no ids, so records can only be matched on names and URLs.
"""

__version__ = "0.1.0"
