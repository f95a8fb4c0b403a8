"""Jobs: pipelines of operators whose output is written and published.

A job is a function `job(draft, **options)`. It reads its input from the draft and writes its output to it,
so jobs compose by calling one another, and `TableStore.run` publishes the result atomically.
"""
