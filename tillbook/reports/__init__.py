"""Revenue, refund, SKU and customer reports that go beyond the daily summary."""
