"""Analysis of the crawled and stored repository lists."""
