"""DataFrame-to-DataFrame steps: headers, line extraction, labor pricing, rates, lookups."""
