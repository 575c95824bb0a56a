"""Marketing attribution and channel performance on Spark.

Raw ad clickstream, lead and shop tables are cleaned into a star schema
(``operators.staging``, ``operators.star``); conversions are credited to
campaigns under five attribution models (``operators.attribution``); cost
per acquisition, lead funnels and channel value are reported
(``operators.roi``); and the sources and built tables are profiled and
checked (``operators.profiling``, ``operators.quality``). ``jobs`` runs each
report from a folder of raw tables; ``plans`` builds and maintains the
warehouse; ``streaming`` keeps tables and reports current as the clickstream
arrives.
"""
