"""Reading the stored tables, landed frame files and the update topic, batch or streaming."""
