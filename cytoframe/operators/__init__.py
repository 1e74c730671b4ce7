"""DataFrame-to-DataFrame operators: gate, markers, attribution, k-means, trim."""
