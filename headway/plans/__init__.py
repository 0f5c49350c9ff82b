"""Named jobs.  Each takes ``(spark, folder)``, reads the tables it needs
from ``folder`` and returns a DataFrame; nothing is collected."""
