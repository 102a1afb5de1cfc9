"""Wardrobe and outfit analytics on Spark.

The package cleans raw clothing inventories, enumerates and samples outfits per
owner, checks outfits against a dress code, answers and grades tables or
streams of styling requests, and profiles the logs of an outfit assistant.
Every job is a DataFrame plan; nothing is collected to the driver.
"""
