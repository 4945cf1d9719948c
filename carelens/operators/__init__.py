"""Schema-agnostic DataFrame operators the clinic reports are composed from.

Every operator takes column names as arguments and names no clinic column, so it
works on any table with the right shape.
"""
