"""Jobs: each function takes ``(spark, data_dir)``, reads the raw tables it needs
from ``data_dir`` and returns the answer as a lazy DataFrame."""
