"""Statistics, rankings, TF-IDF, linear regression and cosine search on PySpark."""

from tallyplane.kernels.summary import FitError

__all__ = ["FitError"]
__version__ = "0.1.0"
