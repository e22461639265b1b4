"""Reports over comments, their history and the crawl."""
