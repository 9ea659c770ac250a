"""rowtide: live SQL views over database change streams, on Spark.

Change messages of captured tables are decoded into typed events, turned
into signed rows and netted into current contents; views over those
contents are maintained as DataFrame plans and publish their own changes.
"""
