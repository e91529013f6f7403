"""Lazy DataFrame transforms. None of them reads or writes storage; each
returns a plan that Spark optimises and runs when an action is called."""
