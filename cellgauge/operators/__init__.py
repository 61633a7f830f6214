"""DataFrame -> DataFrame analyses. Every operator is lazy and uses built-in expressions.

Analyses take ``by``: the grouping columns that define a scope. The default
``("profile_id",)`` answers for every profile at once; ``()`` pools all records.
"""
