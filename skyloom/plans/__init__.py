"""Jobs over a folder of upstream tables: each takes (spark, root) and returns a DataFrame.

Jobs that store tables write them under a fresh folder of this run (see
`skyloom.session`) and return what was stored, read back, so the stored table is the
single source of truth and lineage is cut at each stored step.
"""
