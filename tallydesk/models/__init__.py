"""Statistical models of work time, satisfaction, categories and volume.

Functions that take ``interactions`` expect the derived columns added by
`tallydesk.functions.measures.with_measures`. Fitted parameters are kept in tables because there
is one per agent.
"""
