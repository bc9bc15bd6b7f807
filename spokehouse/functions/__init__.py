"""Column expressions shared by the jobs. All of them run inside the JVM.

They take column names or SQL expressions. Functions named ``*_sql`` return SQL fragments for use in larger expressions.
"""
