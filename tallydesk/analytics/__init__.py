"""Call, agent and volume analytics.

Functions that take ``interactions`` expect the derived columns added by
`tallydesk.functions.measures.with_measures`. Null grouping keys form their own group.
"""
