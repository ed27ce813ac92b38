"""Read-only queries on the warehouse and the topic: views, KPIs, measures and audits."""
