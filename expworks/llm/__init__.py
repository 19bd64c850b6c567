"""Operators for preparing large text corpora for model training.

Each module holds one operator with its general interface and, at its end, the job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""

from expworks.functions.shipping import ship_by_value

ship_by_value(__name__)
