"""Relational operators over whole tables: keys, deduplication, top-k, shares and unions."""
