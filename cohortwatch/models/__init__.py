"""Statistical models of student participation.

Spark aggregates student data into model inputs. When the aggregate's size depends only on the
programme, such as counts per item or per class, the few model parameters are fitted with NumPy.
"""
