"""Audits of source deliveries, the resulting rows and table change history."""
