"""Short examples of common queries, each demonstrating one building block.

Like the queries, every recipe takes `(spark, data_dir)`. Use the closest one as a template for a
custom criterion. Recipes that need a measurement period default to calendar year 2019.
"""
